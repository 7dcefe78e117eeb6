SELECT {table_columns} FROM first_sends
