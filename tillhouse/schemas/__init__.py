"""Column, key and constraint definitions for every table that the jobs read or write."""
