"""Structured Streaming jobs over the till feed and the store log.

Late messages are never dropped, so the final result does not depend on arrival order, batch sizes or restarts.
A job processes all available data and returns its stored table; rerunning it with the same output directory resumes
from its checkpoint. With ``follow``, it runs continuously instead.
"""
