SELECT corpus, decade, n FROM new_totals
