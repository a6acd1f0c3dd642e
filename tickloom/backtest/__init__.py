"""Backtest intraday option strategies over stored bars for any number of configurations at once.

A *run* is one combination of configuration, trading day and start time. Its *legs* are calls and puts on the
same at-the-money strike. They all use the nearest expiry, or each uses its own weekly or monthly one. The steps are:

1. ``configurations``: join parameter sets to the watchlist and validate them.
2. ``schedule``: find the time *slots* they trade, look up the index level for each slot, and generate the runs.
3. ``market``: materialize each slot's strike and contracts as a plan, and join each run to their bars for the day.
4. ``trades`` and ``variants``: apply the entry and exit ``rules`` as array expressions on each run's row.
5. ``marks``: compute the run's mark-to-market value per bar, its maximum profit and loss, and its P&L-based exit.
6. ``metrics`` and ``report_text``: build daily results, summaries and exported reports.

``backtester`` chains the first four steps.

The runs-by-bars data is by far the largest intermediate result, and it is never shuffled.
"""
