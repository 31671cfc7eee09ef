"""Sources and sinks.

files      raw zone landing and numbered read-back, CSV reading, TSV / JSON exports
warehouse  raw table declaration, the day-partitioned detail table, marts
workspace  fresh work folders below the session's shared checkpoint folder
"""
