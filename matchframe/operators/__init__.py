"""DataFrame-to-DataFrame operators: matches, cleaning, features, stats, requests,
search, limiters, answer cache, request log, reports and the forest."""
