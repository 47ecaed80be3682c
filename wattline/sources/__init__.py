"""Reading and writing the three raw forms of meter data and the stored readings table."""
