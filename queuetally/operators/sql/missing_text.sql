-- The pattern of text that stands for a missing value: only white space, or a sentinel.
'[\pZ\t-\r\x85]*|NULL|null'
