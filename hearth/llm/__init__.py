"""Operators that prepare text for model training: near-copy and substring
removal, benchmark decontamination, quality, licence and toxicity scoring,
token files and sequence packing, URL verdicts, collocations and the
interaction of filters.

Every operator takes a DataFrame and the names of its id and text columns, so
other columns of the input never matter.
"""
