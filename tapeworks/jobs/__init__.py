"""Job entry points: each reads its input tables from a directory and returns one job's result.

All take ``(spark, data_dir)``. Batch jobs that persist their result also take ``out_dir``, which
is overwritten on rerun. Stateful jobs take a state directory (``home``) and resume where they
stopped when it is reused. Both default to a new directory under ``spark.checkpoint.dir``.

Terminology used in the job docstrings:

* A trade is *complete* if none of its four fields is null, and *keyed* if it also has a key.
* A price is *valid*, or *usable*, if it is finite and positive. A *fill* is a trade with a symbol,
  a valid price and a positive quantity; where sides matter, it must also have a side code.
* The *envelope* is ``partition_no, seq, ts, msg_key``.
* *Log order* is by ``(seq, partition_no)``, and *time order* by ``(ts, partition_no, seq)``.
* A record's *arrival time*, or *effective time*, is its key's running maximum ``ts`` in log order.
* Days are in UTC, string comparisons are exact, and resent records are not deduplicated.

The ``sql`` directory holds reference SQL for the results, used in tests and as documentation.
"""
