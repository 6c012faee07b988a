"""Built-in queries. Each takes a SparkSession and a data directory (see ``DataFolder``) and returns a DataFrame.

Queries that write files use a new scratch directory. To choose the output location, call the functions in
``garimpo.jobs``, ``garimpo.streaming`` and ``garimpo.learning`` directly.
"""
