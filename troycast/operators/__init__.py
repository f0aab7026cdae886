"""DataFrame-to-DataFrame transformations.

Operators work on many series at once: ``keys`` names the columns that identify a series, and empty
keys mean that the table is a single series. Column names must be plain identifiers (see
``columns.normalize_columns``), and monthly tables store the first day of the month in
``month_start``.

To handle data skew, raw rows, any share of which may belong to one series, are only grouped by
aggregations that support a map-side combine. Windows run afterwards, on one row per day or month,
so the calendar bounds the size of every window partition. The two exceptions, ``long_series`` and
``quality.count_out_of_order_rows``, split the raw rows into bounded ranges.
"""
