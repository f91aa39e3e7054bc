"""Reading project tables, landed delimited files and the tables jobs publish."""
