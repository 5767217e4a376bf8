"""DataFrame-to-DataFrame operators.

activity: counts, histories, moments, thresholds, summaries, ranks, trends.
quality: re-crawl merging, late rows, rule checks.
text: tokens and word statistics.
calendar: UTC days, month days, daily counts.
features: vocabularies, index encodings, long-form matrices, vectors.
decomposition: Gram-based exact PCA.
randomized: randomized PCA for wide periods.
kmeans: distributed k-means and choice of k.
clustering: silhouettes and centroid distances.
"""
