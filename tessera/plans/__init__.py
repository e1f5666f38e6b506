"""Jobs: each builds or loads one warehouse table from the source tables in a folder.

Every job is a function of (spark, source_dir) that returns the resulting
DataFrame; jobs that load a target write it under the session's shared folder
(spark.checkpoint.dir) and return what they read back.  Where a job's result
can be stated in plain SQL, a ``.sql`` file of the same subject sits beside
its module and the tests compare the two.
"""
