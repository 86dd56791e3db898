"""Jobs that prepare text for training language models.

Each module holds one operator over a table of texts and the job that runs it on a data folder:
exact and near duplicates, toxicity, benchmark leaks, sharding, chat formatting, main text of web
pages, URL verdicts, tokenising and licence notices.
"""
