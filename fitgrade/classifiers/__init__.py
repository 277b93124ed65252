"""Label texts that match no keyword rule using an external classifier, usually an LLM.

A classifier is any picklable callable that takes a prompt and returns a JSON string; see ``protocol``.
"""
