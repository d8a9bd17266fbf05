"""Market basket analysis: baskets, frequent itemsets, rules, offers and product families.

A basket is the set of distinct stock codes on an invoice with at least two. Duplicate lines do not
affect baskets, so mining can start from valid lines and skip the deduplication shuffle.
"""
