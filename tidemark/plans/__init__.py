"""Jobs over a data folder: each function takes a session and the folder
holding the tables and returns a lazy DataFrame, composing operators and
writing where the job commits something. The ``*_SQL`` constants state the
same results in plain SQL."""
