"""DataFrame operators the analyses are built from: word counting, per-group top-k, histograms,
medians, arg-min, approximate summaries, log-ratio scores and a naive Bayes classifier."""
