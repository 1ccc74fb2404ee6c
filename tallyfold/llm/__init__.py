"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing, packing and sharding.

Unless documented otherwise, operators return one output row per input row. Unused columns pass through unchanged
regardless of their names, except that a result column overwrites an input column of the same name. Texts are never
truncated on read, and empty input produces empty output.
"""
