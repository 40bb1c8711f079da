"""wordcast: a Spark engine for trigram next-word knowledge bases.

Raw yearly 3-gram count lines are filtered by a per-corpus alphabet, split
into two halves by the parity of their stored key, and every trigram is
scored by deleted (held-out) estimation.  The result is an ordered table of
the most probable continuations of every two-word context, plus the
serving, evaluation, audit and streaming jobs built around it.

Every step is a plain DataFrame function made of built-in Spark
expressions, so Catalyst plans, prunes and pushes down the whole build.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "jobs"]
