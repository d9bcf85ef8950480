"""Named queries over a folder of tables.

Each public function takes ``(spark, root, **params)``: ``root`` is the folder
holding ``<table>.parquet`` files. The plans read only the tables they need,
call the operators, and return a lazy DataFrame; the task-driven jobs also
write their results under the shared results folder.
"""
