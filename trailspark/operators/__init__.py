"""DataFrame-to-DataFrame operators: labelling, activities, movement,
data quality, ordered-sequence helpers, places and mode learning."""
