"""workpulse: workflow-task analytics, delay prediction and task assignment on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and ``pyspark.ml``
pipelines over a table of workflow tasks:

* ``sources``   read raw task exports, map headers, validate, write tables;
* ``functions`` column expressions and distributed statistics helpers;
* ``operators`` cleaning, derived features, exploration, delay models,
  assignment planning and plan evaluation;
* ``plans``     end-to-end batch jobs that chain operators and write outputs;
* ``streaming`` Structured Streaming jobs that land and aggregate exports.
"""

__version__ = "0.1.0"
