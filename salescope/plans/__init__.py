"""End-to-end jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` is the folder holding the shop's tables as ``<name>.parquet``. Jobs that
publish files write them into a new folder under the session's checkpoint folder
(or into ``out_dir`` when given) and return their result read back from what they
wrote, so the result is computed once and its lineage is cut.
"""
