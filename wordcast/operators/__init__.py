"""DataFrame operators of the deleted-estimation build and of the jobs around it.

Every operator takes and returns DataFrames and uses only built-in Spark
expressions.  Stage DataFrames carry a ``corpus`` column so one plan can
build several corpora at once while estimating each on its own.
"""
