"""DataFrame operators: cleaning, features, exploration, models, planning, evaluation."""
