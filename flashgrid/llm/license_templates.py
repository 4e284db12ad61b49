"""License texts and notices as templates, by label.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose wording that may be missing.
``<<var;match="...">>`` stands for replaceable wording: ``|`` parts phrases to choose from,
and ``.{0,30}`` is any 0 to 30 words.  All other words must be there in this order.
"""

#: Names that by themselves point to a license.
PHRASES = {
    "gpl": ["gnu general public license"],
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "mit": ["mit license"],
}

_VERSION = '<<beginOptional>>as published by the Free Software Foundation<<endOptional>> <<beginOptional>>either<<endOptional>> <<var;match="version|v">>'
_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED <<beginOptional>>BY <<var;match=".{1,12}">><<endOptional>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL <<var;match=".{1,12}">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
"""
_REDISTRIBUTION = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""

TEMPLATES = {
    "mit": ["""
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
        <<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE <<var;match=".{1,12}">>
        BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.<<endOptional>>
        """],
    "isc": ["""
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.
        """],
    "bsd-2-clause": [_REDISTRIBUTION + _DISCLAIMER],
    "bsd-3-clause": [_REDISTRIBUTION + """
        <<beginOptional>>3.<<endOptional>> Neither the name of <<var;match=".{1,12}">> nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.
        """ + _DISCLAIMER],
    "apache-2.0": [
        """
        Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at <<var;match=".{1,8}">> Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        <<endOptional>>
        """,
    ],
    "gpl-2.0": [f"under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License {_VERSION} 2"],
    "gpl-3.0": [f"under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License {_VERSION} 3"],
    "lgpl": [f'under the <<beginOptional>>terms of the<<endOptional>> GNU <<var;match="Lesser|Library">> General Public License {_VERSION} <<var;match="2|2.1|3">>'],
    "agpl-3.0": [f"under the <<beginOptional>>terms of the<<endOptional>> GNU Affero General Public License {_VERSION} 3"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-nc": ['licensed under <<beginOptional>>a<<endOptional>> <<var;match="CC BY-NC|Creative Commons Attribution-NonCommercial">> <<var;match="2.0|2.5|3.0|4.0">>'],
    "cc-by-sa": ['licensed under <<beginOptional>>a<<endOptional>> <<var;match="CC BY-SA|Creative Commons Attribution-ShareAlike">> <<var;match="2.0|2.5|3.0|4.0">>'],
    "cc-by-4.0": ['licensed under <<beginOptional>>a<<endOptional>> <<var;match="CC BY|Creative Commons Attribution">> 4.0'],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
