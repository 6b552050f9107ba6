"""Operators that prepare text corpora for language-model training.

``queries`` holds one ready-made job per operator over a folder of tables; the other
modules are the operators themselves, which take and return DataFrames.
"""
