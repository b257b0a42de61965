"""A synthetic English and Hebrew corpus small enough to score by hand."""

STOP_WORDS = ["the", "of", "של"]

UNIGRAMS = [
    "new\t1990\t30\t9\t3",
    "new\t1995\t20\t7",
    "york\t1991\t25",
    "york\t1999\t15",
    "private\t1992\t60",
    "sector\t1993\t45",
    "the\t1990\t700",
    "The\t1994\t80",
    "of\t1996\t25",
    "vice\t2000\t10",
    "versa\t2009\t10",
    "new\t2005\t54",
    "ארצות\t2001\t12",
    "הברית\t2002\t14",
    "של\t2003\t400",
]

BIGRAMS = [
    "new york\t1990\t18\t5\t2",
    "new york\t1999\t12",
    "private sector\t1992\t25",
    "The sector\t1994\t4",
    "new sector\t1997\t1",
    "vice versa\t2000\t10",
    "ארצות הברית\t2001\t11",
    # Filtered out: each has a stop word, a word with no unigram count that decade, or a third word.
    "of the\t1996\t20",
    "the sector\t1993\t10",
    "york the\t1993\t5",
    "של הברית\t2003\t2",
    "ghost york\t1991\t3",
    "new ghost\t1991\t3",
    "new york\t2005\t7",
    "new york\t2010\t9",
    "new york city\t1990\t5",
]

TOTALS = [(1990, 1000), (2000, 500)]

EXPECTED_REPORT = [
    (1990, 1, "new york", -78.807613),
    (1990, 2, "private sector", -45.980880),
    (1990, 3, "new sector", -0.474251),
    (1990, 4, "The sector", -0.024521),
    (2000, 1, "vice versa", -49.019557),
    (2000, 2, "ארצות הברית", -42.151954),
]
