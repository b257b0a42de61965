"""Graph algorithms on the word graph formed by each decade's strong collocations."""
