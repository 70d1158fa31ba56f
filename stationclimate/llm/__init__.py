"""Operators for preparing language-model training text at corpus scale.

Every operator takes and returns DataFrames with integer document ids. Text
kernels run on Arrow batches inside Spark tasks: Spark partitions the corpus
and shuffles the partial results, NumPy works on the bytes of one slice.
"""
