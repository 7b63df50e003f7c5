"""Text and vector operators for preparing language-model training data.

Nothing else in the library imports this package; it uses the session and path
helpers of the library and reads the tables ``documents``, ``labels``,
``conversations`` and ``embeddings``.
"""
