"""Structured Streaming jobs that keep warehouse tables current as input lands.

Input can be days late and none may be dropped, so no job uses a watermark. Jobs whose state is one
small row per node, session or alert keep it in Spark's state store. Jobs whose state would grow
with time merge each micro-batch into partitioned tables instead. Either way a replayed batch has
no further effect, and arrival order and batch boundaries do not change the result. A batch writes
only the rows that it changes, as a new layer of each table.
"""
