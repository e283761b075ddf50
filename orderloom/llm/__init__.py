"""Jobs that prepare text, page and vector tables for training language models.

Every operator takes DataFrames and column names, works on whole texts, and keeps its
own general interface; ``jobs`` applies them to tables in a folder. A row never needs
more than its own text (or a bounded group of rows) in a task's memory.
"""
