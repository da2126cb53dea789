"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and a function of
``(spark, tables_dir)`` that applies it to the whole table it is meant for.
Words are maximal runs of characters other than space and the control
characters tab to carriage return; NULL texts count as texts without words.
"""
