"""Known licences by SPDX identifier: full texts, usual one-line notices, and digests of long texts."""

MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_2 = f"""BSD 2-Clause License

{_BSD_CONDITIONS}
{_BSD_DISCLAIMER}"""

BSD_3 = f"""BSD 3-Clause License

{_BSD_CONDITIONS}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

{_BSD_DISCLAIMER}"""

ZLIB = """zlib License

This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution."""

# A text counts with and without its title line.
LICENCE_TEXTS = [(name, text) for name, titled in [
    ("MIT", MIT), ("ISC", ISC), ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3), ("Zlib", ZLIB)]
    for text in (titled, titled.split("\n\n", 1)[1])]

# Names by which notices call a licence.
LICENCE_NAMES = [
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"]),
    ("MIT", ["MIT License", "MIT"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "BSD-2-Clause"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "BSD-3-Clause"]),
    ("GPL-2.0-only", ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"]),
    ("GPL-3.0-only", ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"]),
    ("LGPL-3.0-only", ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"]),
    ("AGPL-3.0-only", ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"]),
    ("MPL-2.0", ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"]),
    ("CC0-1.0", ["CC0 1.0", "CC0 1.0 Universal"]),
    ("CC-BY-4.0", ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA-4.0", ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-4.0", ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"]),
]
# How a notice starts; the licence's name ends it.
NOTICE_STARTS = ["Licensed under ", "Licensed under the ", "Released under the ", "Distributed under the ",
                 "This work is licensed under the ", "This work is licensed under ", "SPDX-License-Identifier: "]
LICENCE_NOTICES = [(licence, start + name) for licence, names in LICENCE_NAMES for name in names
                   for start in NOTICE_STARTS]

# SHA-256 of the canonical form of long licences: with and without the title, and with and without what
# follows the terms, such as advice on how to apply them.
LICENCE_DIGESTS = {
    "Apache-2.0": [
        "d7dd8e5c661e35d656a43688fc21624b0ba52216e4c419c747129bf83780d165",
        "036b5ff6d47b44974c624da95e5bf0ac7ddfe5030e41dfa7ff8ac0c1daa9f32b",
        "d849700f6ffe2241c4de5c4f77cc6ee7a152ddfbb1ec7385106677e743be07a7",
        "6aa661403864282a4d084f1551e8149a5f1a7b5e8b05b6db8e1a8a28d0badc64",
        "f70a2718f78121f2da77cd6afbffffbd668d7c1fd36c85a3ef121e83cb5f48fe",
        "fb388936c12fba660a278043424b3f9a17c6b2e536674e390813ac3d06e7e73a",
    ],
    "GPL-1.0-only": [
        "4b9c6f430e486edd6b8f416e7d7230143912adaa8f3503f9621faf3bf44dcf46",
        "3fd32e07990a51bbdebe0dde1446ae639446153dda8b041b2af3b0f493515920",
        "3c189577fb65b5ca690dea58a28c607afe7220acd9a381c1fefa1dcec59c4297",
        "7dfbfc2ddcded5d2d6a9988629039789c7b6aaea5735e4ede078f961b7035e2a",
        "15233046488dc5646f1c7b08b7aada17cc407bf69168231e5e1b84715d725b73",
        "7df3b2a784663f465cdd83fb3e6703555da5b169756028fb7985db382877efb7",
    ],
    "GPL-2.0-only": [
        "02bf5db11f9bf34187be94a92a3a1cf67da6732b4e27cbebaab47fe2879198d4",
        "4440336c1bacafb9a94d99078947c988951ac62cbce19b0afdc4c515fbe3f32a",
        "8251fa71aabe8418fbca9175efc6c8b3084aff5a3fc713a063c4d33398860a6c",
        "11c23e8d2f627fcb73b81968b1b9ac50e97371e7af1b146354cee6330077f828",
        "e5c696742e2b06f1cbf2357f06edfce871f6d96bb1a6b5d19ce3a4d727285268",
        "748e7faa070c8b147fcdccd10eff3014465f5b004d6b7f4a3b9daec69f980903",
    ],
    "GPL-3.0-only": [
        "ba559632d3add8f0c85df80cb5c0a76328c18114ab3334c0550f8780536ad4be",
        "04c338df1e144c26b24ba7ce4c67c682f65e206935019b6f3f3593ec21459ef5",
        "6bb20030fa622b3167c050cbd739846940af8302ed896f1534965b93b3342247",
        "f5faf9b905f587deca8a69ec8502726a00807a41ff4a410e1f8ecd7b6cc3e134",
        "22fb9eab6c587ba29bf311c60aba8ee70bbd3dc03ec5eecdfb7f3b4188c969cd",
        "2d5ef558308b379992eb899d9941df6b5ec915e90d587d5df2718ce14ccc8e89",
    ],
    "LGPL-2.0-only": [
        "27f3ee715b35c9d7aa22bdc8f97a48d9e7c0df3d37fca4f663d5e47561e38374",
        "665963410c58cfb86ebe9847e3dbb5bfaea0d0e84c58b86cddc04d27e9ddac7c",
        "0d450f706803d68dc47de993bbf985188b4a6ce24e450c4a6815b25a0838b60e",
        "15ab29aab5110e62981e55e986ca8235625c6ad54161a4e62d337de869bb2af1",
        "e22c8e1cb3b856748e50ad173c16a9928fa8e8a87fcc643fa22a75934da6b8d3",
        "f24bc1715ce25260f89c084172589206dd47e1b925617cfc59384a161d00c45f",
    ],
    "LGPL-2.1-only": [
        "c1d7ce9c22e496317555e57c1e40269e18dd64b86807db063728ee9b5f39ab6d",
        "39a1c6abcd08c28133d4ef9b16dbbbee42910cee20093528371daf872befef1c",
        "771b83f43f789eb13193b4393cec39b3c1f9c3a5714805359de61cd008bbe3cb",
        "db0967aba42e66b4d209c87fb4378e41d54009d72db6677fb869574a1e9011ca",
        "6f53003727a741ba6c0db38bf915d1221d9a1c0990d3c5383328d98241fcdcec",
        "3d6147ccce9506bccf7fed9a76eef644fca2ca2311a2e322c53e47c76cb5a7e5",
    ],
    "LGPL-3.0-only": [
        "13980739d6423be0921994d8ce3ce547437735b0e6733161f70b19c962f194b7",
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "d8d0b06e50958b0eba5a23fe34f89208823600494dec35f53d75d38796963973",
        "1ed09ffa99d6543302b4012dbea497253dc6d8cc44327e18f5d94920eae2a643",
    ],
    "MPL-2.0": [
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
        "c0f855aacb6ac1c86bcdd1334db61014d14898798ae14888fea5446cbb9d32e3",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
        "a142ae38742c8c4c35f5fa19e0a40ebfa60fc38535daf9c570ca3d7e012e1e32",
    ],
}
