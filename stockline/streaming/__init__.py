"""Structured Streaming jobs over the receipts feed and order lines.

Each job reads a folder (or file) of Parquet as a file stream and keeps the
state it needs in the checkpoint (for example every receipt ID already
counted). Every micro-batch brings a totals table up to date. A batch that is
repeated after a stop starts from the totals before it, so it counts once.
"""
