"""clickscope: clickstream session analytics on Spark.

From an action log, user profiles and stored analysis tasks, clickscope selects a
demographic cohort, profiles the cohort's sessions by duration and number of steps,
draws repeatable samples in proportion to hourly traffic, and saves the results.
Around that core it prepares raw logs (times, packed key=value statistics, JSON
attributes) and publishes and ingests an ad-click stream.

Every job is a DataFrame plan; nothing is collected to the driver except the one
stored task row whose criteria become literals in the cohort filter.
"""

__version__ = "0.1.0"
