"""Turn web pages, documents and conversations into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as the replacement character.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. When they are passed through, output columns replace those with the same name.
- Results do not depend on row order, partitioning or task retries.
"""
