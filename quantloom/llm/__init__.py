"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on DataFrames with its own general
interface, and a job of (spark, input folder) that applies it to a whole table
and adds digests of the result. Nothing else in the library imports this
package.
"""
