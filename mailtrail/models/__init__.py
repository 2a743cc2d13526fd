"""Models built on the event table: scoring, segmentation and bounce reason template mining."""
