"""Row-level Spark SQL expression builders.

Every function takes SQL expression strings (usually just column names) and returns one for use in
``selectExpr``, ``where`` or ``troycast.operators.frames.derive``. The results use only built-in
expressions and evaluate to null instead of failing on invalid input, even in ANSI mode.

Strings are used instead of ``Column`` objects because each ``Column`` operation makes several JVM
calls, which adds seconds when building a plan with hundreds of them. Values from data or
configuration are interpolated only through ``sql.literal``, which escapes them.
"""
