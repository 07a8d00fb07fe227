"""Jobs: each function takes a session and the folder holding the input tables.

They read the tables with their fixed layouts, run one or more operators and
return the result DataFrame (jobs that persist tables return what they wrote,
read back).
"""
