"""txlake: a PySpark lakehouse pipeline for mobile-money payment data.

Bronze landing of delivered CSV files, typed and deduplicated silver tables
with a quarantine, raw-data profiling and fraud detectors, a type-2 customer
history, a star schema with point-in-time keys, integrity assertions, and
publication to Parquet, a catalog or a JDBC database.  Every operator is a
function from DataFrames to DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
