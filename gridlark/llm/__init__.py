"""Operators that turn a text corpus into training data for language models.

Cleaning: ``language_id``, ``line_templates``, ``minhash`` and ``spot_signatures``. Mixing and
ordering: ``curriculum`` and ``sharding``. Tokenization: ``byte_bpe``, ``token_counts`` and
``token_store``. Search: ``inner_product_search``.

Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
