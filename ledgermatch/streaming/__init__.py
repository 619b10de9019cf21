"""Structured Streaming loaders.

Arriving bank files and exchange messages are read with ``readStream`` and
applied batch by batch in ``foreachBatch``. State lives in the sliced stores of
:mod:`ledgermatch.sources.ledger_store`: batch ``n`` builds version ``n + 1`` of
each store from version ``n``, writing only the trade months it touches, and a
store already at that version is skipped - so a restart that replays a batch
changes nothing. No streaming state store or watermark is used: corrections may
arrive at any time, so nothing may be dropped as late.
"""
