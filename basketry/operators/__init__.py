"""DataFrame transformations.

The operators share the following schemas, where an item is an integer or a string:

* baskets and users have ``items``, an array of distinct, non-null items, and any other columns;
* itemsets have ``items`` in ascending order and ``freq``, the number of baskets that contain them;
* rules have ``antecedent`` in ascending order, ``consequent`` and ``confidence``.
"""
