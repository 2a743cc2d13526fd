"""Streaming jobs that update tables incrementally as events arrive.

Events can arrive days late and must still be counted, so no rows are dropped by a watermark. A
late event updates the stored rows that it affects.
"""
