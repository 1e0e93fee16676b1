"""Structured Streaming jobs over the two feeds.

Events can arrive arbitrarily late, so no job sets a watermark: late data is never dropped, and results do not depend on
arrival order or batch size. Each job processes all available data and returns its result table. Rerunning it with the
same ``target`` resumes from the checkpoint; pass ``TriggerConfig(every=...)`` to keep it running instead.
"""
