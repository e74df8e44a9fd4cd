"""Column names of the task schema and its derived tables."""

# The fifteen required task columns, in standard order.
TASK_COLUMNS = [
    "Workflow_ID",
    "Process_Name",
    "Task_ID",
    "Task_Type",
    "Priority_Level",
    "Department",
    "Assigned_Employee_ID",
    "Task_Start_Time",
    "Task_End_Time",
    "Estimated_Time_Minutes",
    "Actual_Time_Minutes",
    "Delay_Flag",
    "Approval_Level",
    "Employee_Workload",
    "Cost_Per_Task",
]

# Text columns that are filled with "Unknown" when missing.
CATEGORICAL_COLUMNS = [
    "Workflow_ID",
    "Process_Name",
    "Task_ID",
    "Task_Type",
    "Priority_Level",
    "Department",
    "Assigned_Employee_ID",
    "Approval_Level",
]

# Numeric columns that are parsed and filled with their median.
NUMERIC_COLUMNS = [
    "Estimated_Time_Minutes",
    "Actual_Time_Minutes",
    "Employee_Workload",
    "Cost_Per_Task",
]

TIME_COLUMNS = ["Task_Start_Time", "Task_End_Time"]

# Lineage columns of the raw export, carried through cleaning unchanged.
LINEAGE_COLUMNS = ["source_file", "loaded_at"]

# The nine per-task features added by derive_task_features, in order.
FEATURE_COLUMNS = [
    "Calculated_Delay_Minutes",
    "Is_Delayed_Binary",
    "Task_Duration_From_Timestamps",
    "Start_Hour",
    "Start_DayOfWeek",
    "Start_Day_Name",
    "Task_Efficiency",
    "Cost_Per_Minute",
    "Positive_Delay_Minutes",
]

ENGINEERED_COLUMNS = TASK_COLUMNS + FEATURE_COLUMNS + LINEAGE_COLUMNS

# Numeric columns of the engineered table, used by the correlation matrix.
ENGINEERED_NUMERIC_COLUMNS = [
    "Estimated_Time_Minutes",
    "Actual_Time_Minutes",
    "Delay_Flag",
    "Employee_Workload",
    "Cost_Per_Task",
    "Calculated_Delay_Minutes",
    "Is_Delayed_Binary",
    "Task_Duration_From_Timestamps",
    "Start_Hour",
    "Start_DayOfWeek",
    "Task_Efficiency",
    "Cost_Per_Minute",
    "Positive_Delay_Minutes",
]

# Delay model inputs.
LABEL_COLUMN = "Is_Delayed_Binary"
MODEL_CATEGORICAL_FEATURES = ["Task_Type", "Priority_Level", "Department", "Approval_Level"]
MODEL_NUMERIC_FEATURES = [
    "Employee_Workload",
    "Estimated_Time_Minutes",
    "Cost_Per_Task",
    "Start_Hour",
    "Start_DayOfWeek",
]
MODEL_FEATURES = MODEL_CATEGORICAL_FEATURES + MODEL_NUMERIC_FEATURES

EMPLOYEE_SUMMARY_COLUMNS = [
    "Assigned_Employee_ID",
    "Average_Workload",
    "Average_Actual_Task_Time",
    "Employee_Delay_Rate",
    "Average_Cost_Per_Task",
    "Historical_Task_Count",
    "Primary_Department",
    "Average_Cost_Per_Minute",
    "Current_Load_Minutes",
]

UNKNOWN = "Unknown"
