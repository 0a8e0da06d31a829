"""Graph algorithms over distinct edges with non-null string columns ``src`` and ``dst``.

They run to convergence, checkpoint each iteration to shared storage and salt the edges of
high-degree nodes.
"""
