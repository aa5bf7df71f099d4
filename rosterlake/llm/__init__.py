"""Text corpus preprocessing for language-model training: cleaning, deduplication and tokenization.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a string ``text``,
and ignore all other columns regardless of name. The rest of the library does not depend on this
package.
"""
