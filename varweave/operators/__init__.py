"""DataFrame -> DataFrame operators: annotators, cohort statistics, intervals, splicing."""
