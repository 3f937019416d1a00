"""Named queries and jobs over a folder of tables, one function per query.

Every function takes ``(spark, folder)``, reads the tables it needs from that
folder and returns a DataFrame. Jobs also write their text exports and
quarantine tables into a new folder under the session's work folder.
"""
