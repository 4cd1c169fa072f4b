"""DataFrame transformations that process all series at once.

They share these column conventions:

``key``
    The series identifier, at any level of the product hierarchy.
``ds``, ``week_index``
    The week's start date, and its zero-based index in the week range.
``y``, ``yhat``
    Actual and forecast units per selling store.
``points``
    An entire series packed into one row as ``(week_index, y)`` in week order; never longer than its week range.

A weekly table has at most one row per key and week, so per-key windows and arrays are bounded by
the number of weeks, regardless of how many sales rows the key had.
"""
