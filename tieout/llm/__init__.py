"""Operators that turn a raw text corpus into training data for language models.

This subpackage is self-contained: it uses the library's shared helpers, and nothing else imports it.
:mod:`tieout.llm.queries` applies the operators to a directory of tables.
"""

from tieout.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)
