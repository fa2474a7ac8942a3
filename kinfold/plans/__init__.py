"""Batch jobs.

A job takes a session and the folder that holds the input tables, and returns its result as a
DataFrame. Jobs that store something also take ``out_dir``; without it they write to a new
folder in the application's scratch space.
"""
