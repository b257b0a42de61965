"""Analyses built on the counts and scores: report variants, audits, time series and estimates.

``words`` and ``pairs`` are always yearly counts without nulls, as returned by ``filter_valid_rows``,
``parse_words`` and ``parse_pairs``. ``scores`` is the output of ``score_pairs``. All three have a
``corpus`` column.
"""
