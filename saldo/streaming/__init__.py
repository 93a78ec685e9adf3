"""Postings arriving as a stream, folded into the posting table and the marts."""
