"""Individual and cohort career analyses for directors and writers."""
