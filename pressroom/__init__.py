"""pressroom: a Spark engine for hybrid news recommendation.

Raw reading logs and article catalogue exports become clean tables, ranking
signals, content features, training sets, a neural scorer trained across the
cluster, and top-k recommendations for every user.
"""
