"""Operations on text collections that feed language-model training.

Every operator takes a DataFrame of documents and names the id and text
columns it reads. Further columns are passed on; one that has the name of a
column that the operator adds is replaced by it. Null texts count as empty
unless an operator says otherwise.
"""
