"""General DataFrame operators for keyed, ordered logs; all of them tolerate hot keys."""
