"""A hierarchical Pitman-Yor bigram language model for scoring texts by perplexity.

The model follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes",
2006, and uses Chinese restaurant process terminology. Each context word has a *restaurant*, whose
*customers* are the tokens that follow it. Customers with the same *dish* (word) share tables, and
each table counts as one customer in the parent restaurant shared by all contexts. The parent's
base distribution is uniform over the vocabulary plus one out-of-vocabulary token.

``training`` samples seating arrangements, ``scoring`` averages predictions over the samples,
``seating`` implements the Gibbs step for table counts, and ``shards`` partitions the bigrams.
"""
