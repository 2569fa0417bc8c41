"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with the columns ``doc_id`` (an integer) and ``text``, and
processes each text in full. Unless its docstring says otherwise:

* null text is treated as an empty string;
* each input row gets its own result, including duplicate rows and rows with a null ``doc_id``;
* empty input produces an empty result with the same columns;
* extra columns never affect a result, regardless of their names. Operators that report on
  documents drop them, and operators that filter or rewrite documents pass them through.
"""
