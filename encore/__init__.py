"""encore: a PySpark warehouse for music-streaming activity logs.

Raw JSON app logs and a song catalogue are loaded into typed staging tables,
matched into a songplays fact with generated ids, and shaped into users, songs,
artists and time dimensions, with constraint checks, co-located and sorted
storage, incremental and restartable loads, and listening reports.
"""
