"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Text-heavy steps run as Arrow
UDFs that work on whole batches with numpy (see :mod:`quarry.llm.textarrays`).
"""
