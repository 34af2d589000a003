"""Hours, pay, shift coverage and sales per shift.

``rota`` and ``assignments`` are two copies of the roster with the same typed columns, so a report
written for one runs on the other. A *dated shift* is a shift template on a specific date, and a
*duty* is one employee assigned to a dated shift.
"""
