"""crowdlens: find which online communities share the same people.

The library turns monthly comment dumps into activity counts, posting
histories, word statistics and author-by-community features, reduces the
features with distributed PCA, groups communities with k-means, scores the
groups by silhouette and publishes one keyed result per month or day.

Everything is a function from Spark DataFrames to Spark DataFrames.  The
caller owns the SparkSession; nothing here hard-codes hosts or paths.
"""

__all__ = ["config", "session"]
